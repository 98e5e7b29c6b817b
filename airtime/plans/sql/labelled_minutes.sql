-- Fact rows repeated under every combination of their flags' report labels.
-- uses: build_minute_fact, label_combinations
SELECT f.* REPLACE (prime_label AS is_prime, live_label AS is_live, medal_label AS medal_ceremony)
FROM build_minute_fact f
JOIN label_combinations
    ON prime_link = lower(rtrim(is_prime, ' '))
   AND live_link = lower(rtrim(is_live, ' '))
   AND medal_link = lower(rtrim(medal_ceremony, ' '))
