-- uses: local_regression
-- Windows per label and the growing share for each UTC hour of day.
SELECT CAST(hour(window_start) AS INTEGER) AS hour_of_day, count(*) AS windows,
       count(*) FILTER (WHERE trend_label = 'growing') AS growing,
       count(*) FILTER (WHERE trend_label = 'falling') AS falling,
       count(*) FILTER (WHERE trend_label = 'stable') AS stable,
       (count(*) FILTER (WHERE trend_label = 'growing')) / count(*) AS growing_share
FROM local_regression GROUP BY ALL
