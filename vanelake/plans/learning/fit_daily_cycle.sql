WITH points AS (
    SELECT city_name, temp, (event_hour % 24 + 24) % 24 AS hour_of_day,
        cos(2 * pi() * (ms % 86400000) / 86400000) AS c,
        sin(2 * pi() * (ms % 86400000) / 86400000) AS s
    FROM plausible_readings
    QUALIFY count(DISTINCT hour_of_day) OVER (PARTITION BY city_name) >= 12
), fits AS (
    -- Each coefficient is the slope on that part of its regressor which the other doesn't explain.
    SELECT city_name, regr_slope(temp, own_c) AS cos_coef, regr_slope(temp, own_s) AS sin_coef,
        avg(temp) - cos_coef * avg(c) - sin_coef * avg(s) AS base_temp
    FROM (
        SELECT *, c - s * regr_slope(c, s) OVER w AS own_c, s - c * regr_slope(s, c) OVER w AS own_s
        FROM points
        WINDOW w AS (PARTITION BY city_name)
    )
    GROUP BY city_name
)
SELECT city_name, count(*) AS n, base_temp, cos_coef, sin_coef,
    sqrt(cos_coef ** 2 + sin_coef ** 2) AS amplitude,
    sqrt(avg((temp - base_temp - cos_coef * c - sin_coef * s) ** 2)) AS rmse
FROM points
JOIN fits USING (city_name)
GROUP BY city_name, base_temp, cos_coef, sin_coef
