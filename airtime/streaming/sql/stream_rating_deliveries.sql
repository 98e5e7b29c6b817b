-- The newest deliveries, in whatever order the files arrive.
-- uses: newest_deliveries
SELECT * FROM newest_deliveries
