WITH lines AS (
    SELECT sheet_id, grid[1] AS header, unnest(grid) AS cells, (generate_subscripts(grid, 1) - 1)::INT AS row_no
    FROM tweet_sheets
    WHERE sheet_name = 'stock_tweets'
), timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
                 THEN try_strptime(replace(cell[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d')
                 THEN try_strptime(cell, '%m/%d/%Y %H:%M:%S') END
        FOR cell IN [cells[list_position(header, 'Date')], cells[list_position(header, 'Mock_Date')]]
    ] AS times
    FROM lines
    WHERE row_no > 0
)
SELECT sheet_id, row_no, times[1] AS original_time, times[2] AS mock_time,
       cells[list_position(header, 'Tweet')] AS tweet,
       cells[list_position(header, 'Stock Name')] AS stock_name,
       cells[list_position(header, 'Company Name')] AS company_name
FROM timed
