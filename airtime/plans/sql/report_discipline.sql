-- Hours aired and audience at discipline level.
-- uses: report_levels
SELECT * EXCLUDE (report_level, event) FROM report_levels WHERE report_level = 2
