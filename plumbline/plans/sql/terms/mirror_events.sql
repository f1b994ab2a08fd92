-- The mirror's open houses with their texts read as times, and their label.
WITH parsed AS (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(d, '\d\d/\d\d/\d{4}') THEN try_strptime(d, '%m/%d/%Y')
                WHEN regexp_full_match(
                    d, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?)?'
                ) THEN TRY_CAST(d AS TIMESTAMP)
            END
            FOR d IN [fromdate, todate]
        ] AS moments,
        [
            CASE WHEN regexp_full_match(c, '\d\d?:\d\d(:\d\d| ?[AaPp][Mm])?') THEN
                try_strptime(upper(replace(c, ' ', '')), ['%H:%M', '%H:%M:%S', '%I:%M%p'])
            END
            FOR c IN [fromtime, totime]
        ] AS clocks
    FROM open_houses
    WHERE store = 'mirror'
), chosen AS (
    SELECT
        *,
        [
            pair FOR pair IN [clocks, moments]
            IF strftime(pair[1], '%H%M') <> '0000' AND strftime(pair[2], '%H%M') <> '0000'
        ][1] AS times
    FROM parsed
)
SELECT
    provider, mlnumber, fromdate, todate, fromtime, totime, listprice, status,
    moments[1] AS starts_at, moments[2] AS ends_at,
    strftime(times[1], '%-I:%M')
        || if(strftime(times[1], '%p') = strftime(times[2], '%p'), '', strftime(times[1], '%p'))
        || strftime(times[2], '-%-I:%M%p') AS time_label
FROM chosen
