"""Writers for sorted text, CSV reports and transactional tables."""
