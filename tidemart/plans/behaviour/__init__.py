"""Device and visitor behaviour analytics: sessions, navigation paths, searches and audiences."""
