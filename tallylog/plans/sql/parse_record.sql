SELECT msg_partition, msg_offset, object IS NOT NULL AS is_object,
       host, time, method, url, response, bytes, referer, referrer, useragent, latency
FROM records
