-- Writing the table under its declared schema loses and changes nothing.
SELECT * FROM stored_facts
