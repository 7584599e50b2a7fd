['calls_count', 'avg_wait_seconds', 'avg_talk_seconds', 'avg_handle_time', 'sla_percent',
 'abandonment_rate', 'transfer_rate', 'fcr_rate', 'avg_customer_rating', 'avg_sentiment']
