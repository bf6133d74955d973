"""Reading and conforming stored tables, parsing CSV deliveries, snapshot tables."""
