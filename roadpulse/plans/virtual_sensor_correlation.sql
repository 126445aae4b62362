-- uses: virtual_sensor_pivot
-- Pearson correlation of hourly means for each pair of virtual sensors.
SELECT a::BIGINT AS sensor_a, b::BIGINT AS sensor_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS hours_both,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
             AND max(x) FILTER (WHERE y IS NOT NULL) > min(x) FILTER (WHERE y IS NOT NULL)
             AND max(y) FILTER (WHERE x IS NOT NULL) > min(y) FILTER (WHERE x IS NOT NULL)
            THEN corr(y, x) END AS correlation
FROM (SELECT p.a, p.b,
             CASE p.a WHEN 1 THEN sensor_1 WHEN 2 THEN sensor_2 WHEN 3 THEN sensor_3 WHEN 4 THEN sensor_4 END AS x,
             CASE p.b WHEN 2 THEN sensor_2 WHEN 3 THEN sensor_3 WHEN 4 THEN sensor_4 WHEN 5 THEN sensor_5 END AS y
      FROM virtual_sensor_pivot,
           (SELECT * FROM (VALUES (1, 2), (1, 3), (1, 4), (1, 5), (2, 3), (2, 4), (2, 5), (3, 4), (3, 5), (4, 5)) t(a, b)) p)
GROUP BY a, b
