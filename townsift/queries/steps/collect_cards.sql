-- needs: collect_all_page_cards
SELECT DISTINCT prefix, cards.* EXCLUDE (search_id)
FROM collect_all_page_cards AS cards JOIN search_queries USING (search_id)
