-- Minutes more than five times above or below the median of the ten around them.
-- uses: audience_series
WITH around AS (
    SELECT *, list_sort(list(audience) OVER (
               PARTITION BY territory, channel ORDER BY event_minute
               RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING EXCLUDE CURRENT ROW)) AS near
    FROM audience_series
), judged AS (
    SELECT *, (near[(len(near) + 1) // 2]::DECIMAL(28, 4) + near[len(near) // 2 + 1]) * 0.5 AS middle
    FROM around WHERE len(near) >= 4
)
SELECT territory, channel, event_minute, if(audience > middle, 'spike', 'dropout') AS kind,
       audience AS average_audience, middle::DOUBLE AS local_median, len(near)::INT AS neighbours
FROM judged
WHERE middle > 0 AND (audience > 5 * middle OR 5 * audience < middle)
