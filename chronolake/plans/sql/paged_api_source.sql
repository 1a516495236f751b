select batch_no, start_url, page_no, position, unnest($order_fields) from $fetched_orders where complete
