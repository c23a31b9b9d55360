-- Walk outwards from every account that is smaller than all its partners; the smallest to arrive names the group.
WITH RECURSIVE link AS MATERIALIZED (
    SELECT payer AS account_rk, payee AS partner FROM {{transfers}} INTERSECT SELECT payee, payer FROM {{transfers}}
),
walk(origin, account_rk) AS (
    SELECT account_rk, account_rk FROM link GROUP BY account_rk HAVING account_rk < min(partner)
    UNION
    SELECT origin, partner FROM walk JOIN link USING (account_rk) WHERE partner > origin
)
SELECT account_rk, group_rk, count(*) OVER (PARTITION BY group_rk) AS group_size, links
FROM (SELECT account_rk, min(origin) AS group_rk FROM walk GROUP BY account_rk)
JOIN (SELECT account_rk, count(*) AS links FROM link GROUP BY account_rk) USING (account_rk)
