SELECT kind, code, arg_max(label, position) AS label FROM ${code_entries} GROUP BY kind, code
