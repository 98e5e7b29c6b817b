-- All four report levels for the standard channels.
-- uses: report_levels
SELECT * FROM report_levels WHERE lower(rtrim(channel, ' ')) IN ('aurvel one', 'tessomar sport')
