-- Extracted hits with their asset's content and the three flags. Audit times are left out.
-- uses: extract_detections, load_assets
SELECT hit_id, e.client_id, asset_id, media_id, country, market, region, media AS channel,
       local_start, local_stop, utc_start, utc_stop, sport, discipline, event,
       CASE lower(rtrim(medal_ceremony, ' '))
           WHEN 'yes' THEN 'Medal' WHEN 'no' THEN 'Non-Medal' WHEN '' THEN 'Non-Medal'
           ELSE medal_ceremony END AS medal_ceremony,
       source_start, source_stop,
       if(local_start::TIME > TIME '19:00:00' AND local_start::TIME < TIME '22:59:00',
          'Prime', 'Non-Prime') AS is_prime,
       if(utc_start > source_start AND utc_stop < source_stop + INTERVAL 5 SECOND,
          'LIVE', 'OTHER') AS is_live
FROM extract_detections e JOIN load_assets USING (asset_id)
