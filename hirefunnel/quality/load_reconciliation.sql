WITH source AS (
    SELECT dates, count(*) AS source_events, sum(bid)::BIGINT AS source_bids
    FROM {{dated_history}}
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    GROUP BY dates
), loaded AS (
    SELECT dates, count(*) AS fact_rows,
           sum(clicks + conversion + qualified_application + disqualified_application)::BIGINT AS fact_events,
           sum(spend_hour)::BIGINT AS fact_bids
    FROM {{warehouse_full_load}}
    GROUP BY dates
)
SELECT *, source_events = fact_events AND source_bids = fact_bids AS balanced FROM source JOIN loaded USING (dates)
