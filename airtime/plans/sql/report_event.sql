-- Hours aired and audience at event level.
-- uses: report_levels
SELECT * EXCLUDE (report_level) FROM report_levels WHERE report_level = 3
