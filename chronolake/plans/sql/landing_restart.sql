select batch_no, customer_id, name, email, city, tier, is_deleted, updated_at from raw_customers
