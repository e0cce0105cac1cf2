WITH RECURSIVE identifiers AS (
    SELECT DISTINCT customer_id, kind,
           translate(trim(given, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS identifier
    FROM (SELECT customer_id, 'document' AS kind, document_number AS given FROM dim_customer
          UNION ALL SELECT customer_id, 'email', email FROM dim_customer)
    WHERE identifier <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM identifiers a JOIN identifiers b USING (kind, identifier)
), reached AS (
    SELECT customer_id AS origin, customer_id FROM dim_customer
    UNION
    SELECT origin, there FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
