SELECT code, arg_max(label, position) AS label
FROM ${code_entries}
WHERE kind = 'market' AND code <> 'NG'
GROUP BY code
