SELECT user_id, total_paid_for_hotels_before_disc, avg_paid_for_hotels_before_disc, total_paid_for_hotels_after_disc, avg_paid_for_hotels_after_disc, total_disc_for_hotels, avg_disc_for_hotels FROM customer_features
