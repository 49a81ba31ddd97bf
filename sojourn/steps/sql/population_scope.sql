SELECT *, if(definition LIKE '%S', 'POPS', 'POP') AS scope FROM ${distinct_definitions}
