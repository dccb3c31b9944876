"""Monthly recurring revenue (MRR) per subscription, MRR movements and churned revenue."""
