-- needs: job_cards
WITH RECURSIVE all_cards AS (
    SELECT company, listed, trim(lower(split_part(location, ',', 1)), ' ') AS town,
           regexp_extract_all(replace(lower(company), '&', ' and '), '[\pL0-9]+') AS words,
           list_max([i FOR i IN range(1, len(words) + 1) IF words[i] NOT IN ('ltd', 'limited', 'plc', 'inc')]) AS kept,
           array_to_string(words[:kept], ' ') AS form
    FROM (
        SELECT company, location, true AS listed FROM job_cards
        UNION ALL
        SELECT company, location, false FROM (SELECT DISTINCT * FROM feed_cards)
    )
    WHERE company IS NOT NULL
), spellings AS (
    SELECT company, form, count(*) AS cards FROM all_cards GROUP BY ALL
), forms AS (
    SELECT form, count(*) AS cards, bool_or(listed) AS listed, list(DISTINCT town) FILTER (town <> '') AS towns
    FROM all_cards
    GROUP BY form
), pairs AS (
    SELECT slip.form AS typed, other.form AS meant, other.cards,
           list_position([typed[i] = meant[i] FOR i IN range(1, length(typed) + 2)], false) AS fork
    FROM forms AS slip JOIN forms AS other ON other.cards >= 2 * slip.cards
    WHERE NOT slip.listed AND abs(length(slip.form) - length(other.form)) <= 1 AND list_has_any(slip.towns, other.towns)
), slips AS (
    SELECT typed, first(meant ORDER BY cards DESC, meant) AS meant
    FROM pairs
    WHERE typed[fork + 1:] IN (meant[fork + 1:], meant[fork:]) OR typed[fork:] = meant[fork + 1:]
        OR typed[fork + 1] || typed[fork] || typed[fork + 2:] = meant[fork:]
    GROUP BY typed
), chains(form, reached) AS (
    SELECT form, form FROM forms
    UNION ALL
    SELECT form, meant FROM chains JOIN slips ON reached = typed
), employers AS (
    SELECT chains.form, first(company ORDER BY cards DESC, company) AS employer
    FROM chains JOIN spellings ON spellings.form = reached
    WHERE reached NOT IN (SELECT typed FROM slips)
    GROUP BY ALL
)
SELECT company, employer, cards FROM spellings LEFT JOIN employers USING (form)
