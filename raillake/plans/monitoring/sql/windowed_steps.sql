-- Each counter step at the 30 ticks whose five-minute window holds it.
SELECT *, to_timestamp(((epoch_us(scraped_at) + 9999999) // 10000000 + ticks_later) * 10) AS tick
FROM counter_steps, range(30) AS later(ticks_later)
