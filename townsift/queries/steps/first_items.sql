-- needs: list_items
SELECT * FROM list_items WHERE pos < 4
