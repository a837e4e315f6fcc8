-- uses: lifecycle_events
SELECT host, file_name, line_no, bitstream_id, bundle_id, ts AS removed_ts,
       (SELECT min(d.ts) FROM lifecycle_events d
        WHERE d.action = 'delete_bitstream' AND d.bitstream_id = r.bitstream_id
          AND d.ts BETWEEN r.ts AND r.ts + INTERVAL 3600 SECONDS) AS deleted_ts
FROM lifecycle_events r WHERE action = 'remove_bitstream' AND ts IS NOT NULL
