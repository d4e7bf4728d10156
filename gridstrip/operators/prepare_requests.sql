-- Typed pricing request rows with the first failing check, written for DuckDB.
WITH t AS (
    SELECT request_file, row_no,
           upper(string_split(regexp_replace(request_file, '\.[cC][sS][vV]$', ''), '_')[-1]) AS market,
           trim(lookup_id4) AS lookup_id4,
           CASE WHEN regexp_full_match(trim(curve_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(curve_date), '%m/%d/%Y') AS DATE) END AS curve_date,
           CASE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(start_date), '%m/%d/%Y') AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(end_date), '%m/%d/%Y') AS DATE) END AS end_date,
           trim(load_zone) AS load_zone, trim(capacity_zone) AS capacity_zone, trim(utility) AS utility,
           trim(voltage) AS voltage, trim(load_profile) AS load_profile,
           regexp_replace(trim(margin), '^\$', '') AS m, regexp_replace(trim(sleeve_fee), '^\$', '') AS s,
           regexp_replace(trim(billing_surcharge), '^\$', '') AS b, regexp_replace(trim(other_1), '^\$', '') AS o1,
           regexp_replace(trim(other_2), '^\$', '') AS o2
    FROM price_requests
),
n AS (
    SELECT *,
           CASE WHEN regexp_full_match(m, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(m AS DOUBLE) END AS margin,
           CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s AS DOUBLE) END AS sleeve_fee,
           CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(b AS DOUBLE) END AS billing_surcharge,
           CASE WHEN regexp_full_match(o1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(o1 AS DOUBLE) END AS other_1,
           CASE WHEN regexp_full_match(o2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(o2 AS DOUBLE) END AS other_2
    FROM t
),
r AS (
    SELECT *,
           CASE WHEN market IS NULL OR market NOT IN ('ERCOT', 'ISONE', 'MISO', 'NYISO', 'PJM') THEN 'bad_market'
                WHEN curve_date IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'bad_date'
                WHEN end_date < start_date THEN 'bad_range'
                WHEN margin IS NULL OR sleeve_fee IS NULL OR billing_surcharge IS NULL OR other_1 IS NULL
                     OR other_2 IS NULL THEN 'bad_adder'
           END AS reason
    FROM n
)
SELECT request_file, row_no, market, lookup_id4, curve_date, start_date, end_date, load_zone, capacity_zone, utility,
       voltage, load_profile, margin, sleeve_fee, billing_surcharge, other_1, other_2, reason IS NULL AS valid, reason
FROM r
