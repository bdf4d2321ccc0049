"""Fixed parameters of the archives: owners, channels, regions, models and file lists.

Values that must equal those of the upstream data providers are listed plainly,
in their natural order.
"""

from __future__ import annotations

from dataclasses import dataclass

# --- Solar readings -------------------------------------------------------------------

# Owner whose systems make up the PV archives; matched exactly (case and blanks count).
PV_OWNER = "Passiv"
# Reading feeds and their periods in minutes.
PV_PERIODS = (5, 30)
# Monthly PV windows start on the 1st at 12:00 UTC; yearly ones on 2 January at 12:00 UTC.
PV_MONTH_OFFSET_HOURS = 12
PV_YEAR_OFFSET_HOURS = 36

# Messages the reading feed returns inside a 200 body, in the order they are checked.
FEED_ERRORS = (
    ("Your api key is not valid", "invalid_key"),
    ("Your account does not give access", "no_access"),
    ("Missing user id", "missing_user_id"),
    ("Missing api key", "missing_api_key"),
)

# Path of the reading feed per period in minutes.
FEED_ENDPOINTS = {5: "rawdata/api/v4/reading_integrated_5mins", 30: "rawdata/api/v4/reading_integrated"}

# --- Satellite -----------------------------------------------------------------------

# Non-HRV SEVIRI channels in declared order, and the rescaling bounds (min, max) of every channel.
NON_HRV_CHANNELS = (
    "IR_016", "IR_039", "IR_087", "IR_097", "IR_108", "IR_120",
    "IR_134", "VIS006", "VIS008", "WV_062", "WV_073",
)
HRV_CHANNELS = ("HRV",)
CHANNEL_BOUNDS = {
    "IR_016": (-2.5118103, 69.60857),
    "IR_039": (-64.83977, 339.15588),
    "IR_087": (63.404694, 340.26526),
    "IR_097": (2.844452, 317.86752),
    "IR_108": (199.10002, 313.2767),
    "IR_120": (-17.254883, 315.99194),
    "IR_134": (-26.29155, 274.82297),
    "VIS006": (-1.1009827, 93.786545),
    "VIS008": (-2.4184198, 101.34922),
    "WV_062": (199.57048, 249.91806),
    "WV_073": (198.95093, 286.96323),
    "HRV": (-1.2278595, 103.90016),
}
BAND_SETS = {"nonhrv": NON_HRV_CHANNELS, "hrv": HRV_CHANNELS}

# Validation region in projection metres: x from -480064.6 down to -996133.85, y 4512606.3 to 5058679.8.
ROI_X = (-480064.6, -996133.85)
ROI_Y = (4512606.3, 5058679.8)
# Share of missing pixels above which an image fails validation.
NULL_FRACTION_LIMIT = 0.05

# Named crop boxes (min_lon, min_lat, max_lon, max_lat); None means no crop.
AREAS = {"UK": (-16.0, 45.0, 10.0, 62.0), "RSS": None}


@dataclass(frozen=True)
class Satellite:
    name: str
    collection: str
    cadence_mins: int
    sub_longitude: float


SATELLITES = {
    "rss": Satellite("rss", "msg-rss-native", 5, 9.5),
    "odegree": Satellite("odegree", "msg-0deg-native", 15, 0.0),
    "iodc": Satellite("iodc", "msg-iodc-native", 15, 45.5),
}
# Native payload suffix inside a product.
PAYLOAD_SUFFIX = ".nat"
# Decoder attributes that describe the reader, not the scan, and are not archived.
DROPPED_ATTRS = ("area", "_satpy_id")

# Geostationary view: semi-axes and satellite height above the equator, metres.
GEOS_A = 6378169.0
GEOS_B = 6356583.8
GEOS_H = 35785831.0

# --- Forecasts ----------------------------------------------------------------------

# Level types kept in assembled runs, and the decoder's placeholder field that is dropped.
KEPT_LEVEL_TYPES = ("surface", "heightAboveGround", "isobaricInhPa")
UNKNOWN_FIELD = ("surface", "unknown", "instant")

# Expected forecast steps in hours per model.
MODEL_STEPS = {
    "gfs": list(range(0, 82, 3)),
    "icon_global": list(range(0, 73, 3)),
    "ecmwf_ens": list(range(0, 49, 6)),
}

# GFS: step files 0 to 81 hours by 3 at 0.25 degrees.
GFS_STEPS = list(range(0, 82, 3))
GFS_BASE_URL = "https://data.rda.ucar.edu/ds084.1"

# ICON-EU single-level variables (56), pressure-level variables (7) and pressure levels (20), steps 0-78.
ICON_EU_SINGLE_LEVEL = (
    "alb_rad", "alhfl_s", "ashfl_s", "asob_s", "asob_t", "aswdifd_s", "aswdifu_s", "aswdir_s",
    "athb_s", "athb_t", "aumfl_s", "avmfl_s", "cape_con", "cape_ml", "clch", "clcl", "clcm",
    "clct", "clct_mod", "cldepth", "h_snow", "hbas_con", "htop_con", "htop_dc", "hzerocl",
    "pmsl", "ps", "qv_2m", "qv_s", "rain_con", "rain_gsp", "relhum_2m", "rho_snow", "runoff_g",
    "runoff_s", "snow_con", "snow_gsp", "snowlmt", "synmsg_bt_cl_ir10.8", "t_2m", "t_g",
    "t_snow", "tch", "tcm", "td_2m", "tmax_2m", "tmin_2m", "tot_prec", "tqc", "tqi", "u_10m",
    "v_10m", "vmax_10m", "w_snow", "ww", "z0",
)
ICON_EU_PRESSURE_VARIABLES = ("clc", "fi", "omega", "relhum", "t", "u", "v")
ICON_EU_PRESSURE_LEVELS = (
    1000, 950, 925, 900, 875, 850, 825, 800, 775, 700, 600, 500, 400, 300, 250, 200, 150, 100, 70, 50,
)
ICON_EU_STEPS = list(range(0, 79))
ICON_BASE_URL = "https://opendata.dwd.de/weather/nwp/icon-eu/grib"
ICON_EU_FILE_PREFIX = "icon-eu_europe_regular-lat-lon"

# ICON global: single-level variables, pressure-level variables and levels, invariant cell coordinates, steps 0-72.
ICON_GLOBAL_SINGLE_LEVEL = (
    "alb_rad", "alhfl_s", "ashfl_s", "asob_s", "asob_t", "aswdifd_s", "aswdifu_s", "aswdir_s",
    "athb_s", "athb_t", "aumfl_s", "avmfl_s", "cape_con", "cape_ml", "clch", "clcl", "clcm",
    "clct", "clct_mod", "cldepth", "c_t_lk", "freshsnw", "fr_ice", "h_snow", "h_ice", "h_ml_lk",
    "hbas_con", "htop_con", "htop_dc", "hzerocl", "pmsl", "ps", "qv_2m", "qv_s", "rain_con",
    "rain_gsp", "relhum_2m", "rho_snow", "runoff_g", "runoff_s", "snow_con", "snow_gsp", "snowlmt",
    "synmsg_bt_cl_ir10.8", "t_2m", "t_g", "t_snow", "t_ice", "t_s", "tch", "tcm", "td_2m",
    "tmax_2m", "tmin_2m", "tot_prec", "tqc", "tqi", "tqr", "tqs", "tqv", "u_10m", "v_10m",
    "vmax_10m", "w_snow", "w_so", "ww", "z0",
)
ICON_GLOBAL_PRESSURE_VARIABLES = ("fi", "relhum", "t", "u", "v")
ICON_GLOBAL_PRESSURE_LEVELS = (1000, 950, 925, 900, 850, 800, 700, 600, 500, 400, 300, 250, 200, 150, 100, 70, 50, 30)
ICON_GLOBAL_INVARIANT = ("clat", "clon")
ICON_GLOBAL_STEPS = list(range(0, 73))
ICON_GLOBAL_FILE_PREFIX = "icon_global_icosahedral"

# Areas archived from global forecasts (min_lon, min_lat, max_lon, max_lat), bounds inclusive.
FORECAST_AREAS = {
    "uk": (-16.0, 45.0, 10.0, 62.0),
    "india": (67.0, 6.0, 98.0, 37.0),
    "west-europe": (-12.0, 35.0, 16.0, 60.0),
}

# Archives with their window grain and how many of the latest windows may still be absent.
ARCHIVES = {
    "rss": ("month", 0),
    "odegree": ("month", 0),
    "iodc": ("month", 0),
    "gfs": ("month", 1),
    "ecmwf_ens": ("month", 3),
    "cams": ("week", 2),
}

# CAMS Europe air-quality variables requested every week (18).
CAMS_VARIABLES = (
    "alder_pollen", "ammonia", "birch_pollen", "carbon_monoxide", "dust", "grass_pollen",
    "nitrogen_dioxide", "nitrogen_monoxide", "non_methane_vocs", "olive_pollen", "ozone",
    "particulate_matter_10um", "particulate_matter_2.5um", "peroxyacyl_nitrates",
    "pm10_wildfires", "ragweed_pollen", "secondary_inorganic_aerosol", "sulphur_dioxide",
)
# CAMS request: the 00:00 run, lead hours 0 to 96, heights in metres.
CAMS_LEAD_HOURS = list(range(0, 97))
CAMS_LEVELS = (0, 50, 250, 500, 1000, 3000, 5000)

# --- Geodesy (Ordnance Survey guide to coordinate systems in Great Britain) ----------------

WGS84_A = 6378137.0
WGS84_B = 6356752.3142
# Helmert transform WGS84 -> OSGB36: translations (m), scale (ppm), rotations (arc seconds).
HELMERT_T = (-446.448, 125.157, -542.060)
HELMERT_S_PPM = 20.4894
HELMERT_R_ARCSEC = (-0.1502, -0.2470, -0.8421)
# Airy 1830 ellipsoid and National Grid transverse Mercator.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
NG_F0 = 0.9996012717
NG_LAT0 = 49.0
NG_LON0 = -2.0
NG_E0 = 400000.0
NG_N0 = -100000.0
