-- The elements of each distinct page in web_pages: where they start and end, and their text.
-- Of the named entities, only the common ones are known here.
WITH split AS (
    SELECT md5(html) AS doc, regexp_extract_all(html,
        '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script>|$)|<style\b.*?(?:</style>|$)'
        || '|</?[a-z](?:[^>"'']|"[^"]*"|''[^'']*'')*>|<[!?][^>]*>|</?[a-z].*|&#?\w+;|[^<&]+|.') AS tokens
    FROM (SELECT DISTINCT html FROM web_pages)
), tokens AS (
    SELECT doc, place, token,
           CASE WHEN token LIKE '%>' THEN lower(regexp_extract(token, '^<(/?[A-Za-z][^\s/>]*)', 1)) ELSE '' END AS tag,
           CASE WHEN token LIKE '%/>' OR tag IN ('script', 'style', 'area', 'base', 'br', 'col', 'embed', 'hr', 'img',
                    'input', 'link', 'meta', 'param', 'source', 'track', 'wbr') THEN '' ELSE tag END AS move,
           CASE WHEN token LIKE '<_%' THEN ''
                WHEN regexp_full_match(token, '&#([0-9]+|x[0-9A-Fa-f]+);') THEN chr(('0' || token[3:-2])::INT)
                WHEN token LIKE '&%' THEN coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                    '&nbsp;': chr(160), '&copy;': '©', '&middot;': '·', '&eacute;': 'é', '&pound;': '£',
                    '&euro;': '€', '&ndash;': '–', '&rsquo;': '’'}[token], token)
                ELSE token END AS text
    FROM (SELECT doc, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM split)
), walked AS (
    SELECT doc, list(text ORDER BY place) AS texts,
           list_reduce(
               list({'names': [move], 'depths': []::BIGINT[]} ORDER BY place),
               lambda walk, step: {
                   'names': CASE
                       WHEN step.names[1] = '' THEN walk.names
                       WHEN step.names[1] NOT LIKE '/%' THEN step.names || walk.names
                       ELSE walk.names[coalesce(list_position(walk.names, step.names[1][2:]), 0) + 1:] END,
                   'depths': list_append(walk.depths, len(walk.names))},
               {'names': []::VARCHAR[], 'depths': []::BIGINT[]}).depths AS depths_before
    FROM tokens
    GROUP BY doc
), spans AS (
    SELECT doc, place, tag, token, texts,
           coalesce(place + list_position([d <= depths_before[place] FOR d IN depths_before[place + 1:]], true),
                    len(texts) + 1) AS beyond
    FROM tokens JOIN walked USING (doc)
    WHERE tag IN ('ul', 'li', 'div', 'a', 'h2', 'h3', 'h4', 'p', 'span')
)
SELECT doc, place, beyond, tag, token,
       regexp_extract_all(regexp_extract(token, '(?i)\sclass\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '[^\s"'']+')
           AS classes,
       coalesce(array_to_string(texts[place:beyond - 1], ''), '') AS raw_text,
       regexp_replace(raw_text, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS text
FROM spans
