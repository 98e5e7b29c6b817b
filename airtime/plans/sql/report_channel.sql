-- Hours aired and audience at channel level.
-- uses: report_levels
SELECT * EXCLUDE (report_level, sport, discipline, event) FROM report_levels WHERE report_level = 0
