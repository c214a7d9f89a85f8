SELECT *, count(*) OVER w AS n_days, avg(mean_temp) OVER w AS normal_temp,
    CASE WHEN n_days >= 3 AND stddev_samp(mean_temp) OVER w >= 1e-6
        THEN (mean_temp - normal_temp) / stddev_samp(mean_temp) OVER w END AS z_score
FROM hourly_means
WINDOW w AS (PARTITION BY city_name, (event_hour % 24 + 24) % 24)
