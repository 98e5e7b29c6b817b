-- Hours aired and audience at sport level.
-- uses: report_levels
SELECT * EXCLUDE (report_level, discipline, event) FROM report_levels WHERE report_level = 1
