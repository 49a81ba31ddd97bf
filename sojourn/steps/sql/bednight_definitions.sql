SELECT * FROM stored_facts WHERE definition LIKE 'N%'
