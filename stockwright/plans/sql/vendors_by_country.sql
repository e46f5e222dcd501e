SELECT
    country, count(*) AS vendors, avg(late_arrival_rate) AS avg_late_rate,
    avg(composite_score) AS avg_score
FROM {vendor_leaderboard}
WHERE country IS NOT NULL
GROUP BY ALL
