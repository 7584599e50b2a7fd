-- The state at `moment` of an agent whose last event is this row.
CASE WHEN status IN ('abandoned', 'voicemail') THEN 'available'
    WHEN epoch_us(moment) - epoch_us(arrived_at) < talk_seconds::BIGINT * 100000 THEN 'in_call'
    WHEN epoch_us(moment) - epoch_us(arrived_at) < (talk_seconds::BIGINT + wrap_up_seconds) * 100000
        THEN 'wrap_up'
    ELSE 'available' END
