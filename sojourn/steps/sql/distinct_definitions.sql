SELECT DISTINCT destination, definition FROM ${bednight_definitions}
