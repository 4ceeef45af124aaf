-- What a simulated and an executed purge find and leave.
SELECT mode, tables.kind || '_history' AS table_name, TIMESTAMP '2025-06-16' AS date_limite,
       count(id) FILTER (expired) AS lignes_concernees,
       count(id) FILTER (expired AND mode = 'execution') AS lignes_supprimees,
       count(id) FILTER (NOT expired OR mode = 'simulation') AS lignes_restantes,
       min(created_at) FILTER (NOT expired OR mode = 'simulation') AS oldest_remaining
FROM (VALUES ('simulation'), ('execution')) modes(mode),
     (VALUES ('address'), ('prediction')) tables(kind)
LEFT JOIN (SELECT *, created_at < TIMESTAMP '2025-06-16' AS expired FROM {{history_rows}})
    USING (kind)
GROUP BY mode, tables.kind
