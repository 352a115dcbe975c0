WITH lagged AS (
    SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month,
        (year(loaded_at AT TIME ZONE 'UTC') * 12 + month(loaded_at AT TIME ZONE 'UTC'))
            - (year(sale_date) * 12 + month(sale_date)) AS lag,
        amount
    FROM typed_sales
    WHERE sale_date IS NOT NULL
)
SELECT load_month, count(*) AS lines, count(*) FILTER (WHERE lag > 1) AS late_lines,
    count(*) FILTER (WHERE lag < 0) AS future_lines,
    CAST(coalesce(sum(amount) FILTER (WHERE lag > 1), 0) AS DOUBLE) AS late_amount,
    CAST(max(lag) AS INTEGER) AS max_lag
FROM lagged
GROUP BY load_month
