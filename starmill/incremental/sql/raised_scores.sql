-- uses: sales
WITH prompt AS (
    SELECT order_id, max(review_score) AS note_avant FROM stg_order_reviews
    WHERE ((@time(review_answer_timestamp))::DATE - (@time(review_creation_date))::DATE > 7)
          IS NOT TRUE
    GROUP BY ALL
)
SELECT order_id, order_item_id, note_avant, note_avis
FROM sales LEFT JOIN prompt USING (order_id) WHERE note_avant IS DISTINCT FROM note_avis
