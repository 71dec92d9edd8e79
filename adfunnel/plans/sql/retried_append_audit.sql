-- Groups of fact rows equal in all 15 columns with more than one member.
SELECT *, count(*) AS copies FROM events_etl GROUP BY ALL HAVING count(*) > 1
