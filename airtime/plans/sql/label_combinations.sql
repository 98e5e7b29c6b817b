-- Every combination of one prime, one live and one medal bridge row, with folded links.
SELECT lower(rtrim(p.flag_link, ' ')) AS prime_link, p.report_label AS prime_label,
       lower(rtrim(l.flag_link, ' ')) AS live_link, l.report_label AS live_label,
       lower(rtrim(m.flag_link, ' ')) AS medal_link, m.report_label AS medal_label
FROM label_bridges p
JOIN label_bridges l ON lower(rtrim(l.bridge, ' ')) = 'live'
JOIN label_bridges m ON lower(rtrim(m.bridge, ' ')) = 'medal'
WHERE lower(rtrim(p.bridge, ' ')) = 'prime'
