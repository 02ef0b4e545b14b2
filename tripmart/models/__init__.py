"""Statistical models of trips, trained on earlier trips and evaluated on later ones."""
