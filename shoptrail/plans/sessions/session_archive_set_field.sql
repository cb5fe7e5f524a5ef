WITH records AS (
    SELECT record_id, string_split(rtrim(aggr_info, '|'), '|') AS pieces,
           list_position([split_part(piece, '=', 1) FOR piece IN pieces], 'city') AS found
    FROM session_archive
)
SELECT record_id,
       array_to_string([CASE WHEN place = found THEN 'city=withheld' ELSE piece END FOR piece, place IN pieces], '|')
           AS aggr_info,
       found IS NOT NULL AS replaced
FROM records
