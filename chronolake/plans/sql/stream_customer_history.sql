select *, valid_to is null as is_current from $customer_event_history
