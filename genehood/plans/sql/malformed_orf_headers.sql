SELECT DISTINCT path, header FROM headers
WHERE len(string_split(header, ' # ')) < 4
   OR TRY_CAST(split_part(header, ' # ', 2) AS BIGINT) IS NULL OR NOT regexp_full_match(split_part(header, ' # ', 2), '[+-]?[0-9]+')
   OR TRY_CAST(split_part(header, ' # ', 3) AS BIGINT) IS NULL OR NOT regexp_full_match(split_part(header, ' # ', 3), '[+-]?[0-9]+')
   OR split_part(header, ' # ', 4) NOT IN ('1', '-1')
   OR NOT regexp_matches(split_part(header, ' # ', 1), '_[0-9]+$')
