SELECT coalesce(reason, 'loaded') AS outcome, count(*) AS rows, CAST(sum(amount) AS DOUBLE) AS amount
FROM typed_reasoned
GROUP BY 1
UNION ALL
SELECT 'total', count(*), CAST(sum(amount) AS DOUBLE) FROM typed_reasoned
