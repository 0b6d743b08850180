-- Every plan with its length and list price.
SELECT subscription_type_id, title, duration_days, price FROM subscription_types
