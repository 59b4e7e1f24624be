-- Sessions with exact repeats removed.
SELECT DISTINCT * FROM sessions
