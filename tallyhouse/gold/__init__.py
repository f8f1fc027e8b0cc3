"""Gold layer: a star schema with a sales fact table and customer, product and date dimensions."""
