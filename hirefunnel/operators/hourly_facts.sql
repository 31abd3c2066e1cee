-- Unstamped facts of the enclosing statement's `loaded_events`, as full joins of the four kinds' rollups.
WITH rollups AS {{kind_rollup}}
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, bid_set, spend_hour,
       coalesce(k.events, 0) AS clicks, coalesce(c.events, 0) AS conversion,
       coalesce(q.events, 0) AS qualified_application, coalesce(u.events, 0) AS disqualified_application,
       'Cassandra' AS sources, company_id
FROM (FROM rollups WHERE custom_track = 'click') AS k
FULL JOIN (FROM rollups WHERE custom_track = 'conversion') AS c
    USING (job_id, dates, hours, publisher_id, campaign_id, group_id, bid_set, spend_hour)
FULL JOIN (FROM rollups WHERE custom_track = 'qualified') AS q
    USING (job_id, dates, hours, publisher_id, campaign_id, group_id, bid_set, spend_hour)
FULL JOIN (FROM rollups WHERE custom_track = 'unqualified') AS u
    USING (job_id, dates, hours, publisher_id, campaign_id, group_id, bid_set, spend_hour)
LEFT JOIN (SELECT id AS job_id, company_id FROM job) USING (job_id)
