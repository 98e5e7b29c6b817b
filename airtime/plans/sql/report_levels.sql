-- All four report levels for all channels. Means are rounded in whole numbers, as DuckDB
-- divides decimals in floating point.
-- uses: labelled_minutes
WITH levelled AS (
    SELECT * REPLACE (if(report_level >= 1, sport, NULL) AS sport,
                      if(report_level >= 2, discipline, NULL) AS discipline,
                      if(report_level >= 3, event, NULL) AS event)
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS report_level FROM labelled_minutes)
), totals AS (
    SELECT report_level, client_id, min(market) AS market, min(channel) AS channel,
           min(sport) AS sport, min(discipline) AS discipline, min(event) AS event,
           min(is_prime) AS is_prime, min(is_live) AS is_live, min(medal_ceremony) AS medal_ceremony,
           count(*) AS aired, max(average_audience) AS peak,
           nullif(count(average_audience), 0) AS rated, (sum(average_audience) * 10000)::HUGEINT AS viewers,
           nullif(count(share), 0) AS shared, (sum(share) * 10000)::HUGEINT AS shares
    FROM levelled m
    GROUP BY report_level, client_id, lower(rtrim(m.market, ' ')), lower(rtrim(m.channel, ' ')),
             lower(rtrim(m.sport, ' ')), lower(rtrim(m.discipline, ' ')), lower(rtrim(m.event, ' ')),
             lower(rtrim(m.is_prime, ' ')), lower(rtrim(m.is_live, ' ')), lower(rtrim(m.medal_ceremony, ' '))
)
SELECT * EXCLUDE (aired, peak, rated, viewers, shared, shares),
       ((aired * 100 + 30) // 60 * 0.01)::DECIMAL(18, 2) AS broadcast_hours,
       (sign(viewers) * ((abs(viewers) + 50 * rated) // (100 * rated))::BIGINT * 0.01)::DECIMAL(18, 2) AS audience_avg,
       peak AS audience_max,
       (sign(viewers) * ((abs(viewers) + 3000) // 6000)::BIGINT * 0.01)::DECIMAL(28, 2) AS viewer_hours,
       ((rated * 100 + 30) // 60 * 0.01)::DECIMAL(18, 2) AS hours_with_audience,
       (sign(shares) * ((abs(shares) + 50 * shared) // (100 * shared))::BIGINT * 0.01)::DECIMAL(18, 2) AS share_avg
FROM totals
