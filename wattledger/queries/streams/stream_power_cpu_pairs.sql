SELECT reading.ts, servername, averageconsumedwatts AS watts, load.ts AS sample_ts, cpu_util
FROM readings AS reading JOIN cpu_samples AS load USING (servername)
WHERE averageconsumedwatts IS NOT NULL AND cpu_util BETWEEN 0 AND 100
  AND epoch_us(load.ts) > epoch_us(reading.ts) - 1200000000 AND load.ts <= reading.ts
