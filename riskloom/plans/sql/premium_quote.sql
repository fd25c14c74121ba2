SELECT request_id, quote.* FROM {{priced_requests}}
