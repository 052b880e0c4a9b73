"""DuckDB reference queries for the access audit, run against views named after the operational tables."""

EFFECTIVE_ROLES = """
WITH RECURSIVE step AS (SELECT DISTINCT grantee, grant_name FROM role_grant WHERE kind = 'role'),
reached(grantee, role_name, depth) AS (
    SELECT grantee, grant_name, 1 FROM step
    UNION
    SELECT r.grantee, s.grant_name, r.depth + 1 FROM reached AS r JOIN step AS s ON s.grantee = r.role_name
    WHERE r.depth < (SELECT count(DISTINCT grant_name) FROM step)
)
SELECT grantee, role_name, min(depth) AS depth FROM reached WHERE grantee <> role_name GROUP BY grantee, role_name
"""

_PERMISSIONS = f"""
SELECT held.grantee AS username, g.grant_name AS kind, role_name AS granted_to, depth
FROM (SELECT * FROM ({EFFECTIVE_ROLES}) UNION SELECT grantee, grantee, 0 FROM role_grant) AS held
JOIN role_grant AS g ON g.grantee = held.role_name AND g.kind = 'execute'
QUALIFY row_number() OVER (PARTITION BY held.grantee, g.grant_name ORDER BY depth, role_name) = 1
"""

AUDITED_REQUESTS = f"""
SELECT DISTINCT seq, username, kind, depth IS NOT NULL AS allowed
FROM desk_request LEFT JOIN ({_PERMISSIONS}) USING (username, kind)
"""

PERMISSION_USAGE = f"""
SELECT username, kind, granted_to, depth, count(DISTINCT seq) AS requests, max(ts) AS last_used
FROM ({_PERMISSIONS}) LEFT JOIN desk_request USING (username, kind)
WHERE username IN (SELECT username FROM staff)
GROUP BY username, kind, granted_to, depth
"""
