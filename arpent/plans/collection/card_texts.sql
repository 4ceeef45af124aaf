-- Each card's text, and the texts of its elements by class. Markup is cut at every tag.
WITH cards AS (
    SELECT page_id, source, generate_subscripts(found, 1)::INT AS position, unnest(found) AS card
    FROM (
        SELECT *, regexp_extract_all(
            html, '(?s)<article\s[^>]*?class="(?:[^"]* )?card(?: [^"]*)?"[^>]*>(.*?)</article>', 1
        ) AS found
        FROM listing_pages
    )
), pieces AS (
    SELECT *, generate_subscripts(parts, 1) AS ordinal, unnest(parts) AS piece
    FROM (SELECT *, string_split('whole>' || card, '<') AS parts FROM cards)
), elements AS (
    SELECT page_id, source, position, card, ordinal,
           regexp_extract(piece, '^[a-z0-9]+') AS tag,
           string_split(regexp_extract(piece, '^[^>]* class="([^"]*)"', 1), ' ') AS classes,
           split_part('<' || array_to_string(parts[ordinal:], '<'), '</' || tag || '>', 1) AS markup
    FROM pieces WHERE NOT starts_with(piece, '/')
), texts AS (
    SELECT *, markup.regexp_replace('<[^>]*>', ' ', 'g').replace('&nbsp;', ' ')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
        .regexp_replace('[\s\v\x{85}\pZ]+', ' ', 'g').trim() AS text
    FROM elements
)
SELECT page_id, source, position, card,
       first(text ORDER BY ordinal) AS whole,
       first(text ORDER BY ordinal) FILTER (tag = 'p') AS paragraph,
       first(text ORDER BY ordinal) FILTER ('title' IN classes) AS title,
       first(text ORDER BY ordinal) FILTER ('price' IN classes) AS price,
       first(text ORDER BY ordinal) FILTER ('price-m2' IN classes) AS price_m2,
       first(text ORDER BY ordinal) FILTER ('place' IN classes) AS place,
       first(text ORDER BY ordinal) FILTER ('blurb' IN classes) AS blurb,
       first(text ORDER BY ordinal) FILTER ('facts' IN classes) AS facts_block,
       list(text ORDER BY ordinal) FILTER ('fact' IN classes) AS facts,
       string_agg(text, ', ' ORDER BY ordinal) FILTER ('tag' IN classes AND text <> '') AS tags
FROM texts GROUP BY ALL
