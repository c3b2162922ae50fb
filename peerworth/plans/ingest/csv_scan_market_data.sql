SELECT delivery_id, line_no,
       CASE WHEN field IS NULL THEN 'malformed'
            WHEN list_has_any(unreadable, ['price', 'market_cap']) THEN 'bad_value' ELSE 'ok' END AS status,
       nullif(field['ticker'], '') AS ticker, number['price'] AS price, number['market_cap'] AS market_cap,
       CASE WHEN regexp_full_match(field['as_of_date'], ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             AND NOT contains(field['as_of_date'], '0000')
            THEN try_cast(field['as_of_date'] AS DATE) END AS as_of_date
FROM ${csv_numbers}
WHERE dataset = 'market_data'
