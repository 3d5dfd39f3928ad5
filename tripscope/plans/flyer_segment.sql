SELECT user_id, flyer_segmentation FROM customer_segments
