"""Product recommendations: latent factor model training, serving and monitoring, plus basic product affinities."""
