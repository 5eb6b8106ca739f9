-- Every tr of the news tables. Patterns stand in for an HTML parser here: they need closed tags and
-- an unnested table, and know only the common entities.
WITH tables AS (
    SELECT page_id, ticker, fetched_at,
           regexp_extract_all(
               regexp_extract(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                              '(?is)<table[^>]*\sid=["'']?news-table["''\s>].*?</table>'),
               '(?is)<tr\b.*?</tr>') AS trs
    FROM news_pages
), cells AS (
    SELECT * EXCLUDE (tr), [
        CASE WHEN regexp_matches(tr, pattern) THEN
            regexp_replace(regexp_extract(tr, pattern, 1), '<[^>]*>', '', 'g')
                .replace('&nbsp;', chr(160)).replace('&hellip;', '…').replace('&#x27;', '''')
                .replace('&quot;', '"').replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
        END
        FOR pattern IN [
            '(?is)<td\s[^>]*align=["'']?right[^>]*>(.*?)</td>',
            '(?is)<a\s(?:"[^"]*"|[^>"])*class=(?:["''][^"''>]*)?tab-link-news(?:["''\s][^>]*)?>(.*?)</a>',
            '(?is)<div\s[^>]*news-link-right[^>]*>[^<]*<span[^>]*>(.*?)</span>']
    ] AS texts
    FROM (SELECT * EXCLUDE (trs), unnest(trs) AS tr, generate_subscripts(trs, 1)::INT AS row_pos FROM tables)
), parts AS (
    SELECT * EXCLUDE (texts),
           regexp_replace(texts[1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS time_text,
           regexp_replace(texts[2], '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS headline,
           trim(texts[3], '()') AS source,
           try_strptime(replace(time_text, 'Today', strftime(fetched_at, '%b-%d-%y')), '%b-%d-%y %I:%M%p') AS stated,
           try_strptime(time_text, '%I:%M%p')::TIME AS bare
    FROM cells
)
SELECT page_id, row_pos, ticker, fetched_at, headline, source,
       coalesce(stated, coalesce(
           last_value(if(headline IS NULL, NULL, stated) IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY row_pos),
           fetched_at)::DATE + bare) AS published_at,
       headline IS NOT NULL AND source IS NOT NULL AND coalesce(stated::TIME, bare) IS NOT NULL AS is_valid
FROM parts
