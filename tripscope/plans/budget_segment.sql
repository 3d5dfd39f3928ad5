SELECT user_id, budget_segmentation FROM customer_segments
