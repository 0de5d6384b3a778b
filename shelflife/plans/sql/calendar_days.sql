-- The calendar rows with their day, if it is a real date written yyyy-MM-dd.
SELECT *, CASE WHEN regexp_full_match(date_short_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_short_name >= '0001'
               THEN try_cast(date_short_name AS DATE) END AS day
FROM fiscal_dates
