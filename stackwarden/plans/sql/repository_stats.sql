-- uses: holding
SELECT count(*) FILTER (content = 'open') AS icount_1_bitstream_notembargo,
       count(*) FILTER (content = 'embargoed') AS icount_2_bitstream_embargo,
       count(*) FILTER (content <> 'none') AS icount_3_bitstream_total,
       count(*) FILTER (content = 'none') AS icount_4_notbitstream_total,
       count(*) AS icount_7_total,
       '2024' AS for_year,
       count(*) FILTER (content = 'none' AND accession_year = '2024') AS icount_5_notbitstream_year,
       count(*) FILTER (content <> 'none' AND accession_year = '2024') AS icount_6_bitstream_year,
       '2025-01-20 00:00:00' AS now,
       'All-Collections' AS db_range
FROM holding
