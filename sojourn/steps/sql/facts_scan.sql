SELECT destination, definition FROM stored_facts
