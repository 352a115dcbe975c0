SELECT sk_brand, year, max(goal) AS goal, count(*) AS customers,
    count(*) FILTER (WHERE allocated_exact IS NULL) AS null_allocations,
    CAST(coalesce(sum(allocated_exact), 0) AS DOUBLE) AS allocated_total,
    CAST(round(CAST(max(goal) AS DECIMAL(24,6)) - coalesce(sum(allocated_exact), 0), 2) AS DOUBLE) AS gap
FROM allocation_out
GROUP BY 1, 2
