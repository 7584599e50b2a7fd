-- Whether `text` is strict JSON. DuckDB alone also allows trailing commas, NaN and Infinity.
coalesce(json_valid(text) AND NOT regexp_matches(
    regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'), false)
